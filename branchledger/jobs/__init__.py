"""Jobs that write data: the daily refresh, its stages, and standalone loads."""
