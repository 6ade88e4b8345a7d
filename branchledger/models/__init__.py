"""Models trained on the bank's tables. Training and scoring run on Spark over the full dataset."""
