-- uses: investments
SELECT
    src_row_id, investment_date AS invested_on, loaded_at::DATE AS loaded_on,
    (loaded_on - invested_on)::INT AS days_late
FROM investments
