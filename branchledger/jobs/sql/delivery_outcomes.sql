-- uses: checked_delivery, accepted_delivery
SELECT
    src_row_id, c.transaction_id, if(bad_columns IS NULL, 'accepted', 'quarantined') AS status,
    bad_columns, copies, a.transaction_date, a.amount, a.charges, a.age, a.income
FROM checked_delivery c
LEFT JOIN accepted_delivery a USING (src_row_id)
