-- uses: risk_scored
SELECT src_row_id, investment_id, asset_class, risk_scored.risk_weight_percent, risk_classification
FROM risk_scored
JOIN tb_risk_weighted_asset USING (src_row_id)
