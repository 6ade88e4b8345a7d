SELECT * REPLACE (
    CASE WHEN regexp_full_match(complaint_date, '\d\d?-\d\d?-\d\d')
        THEN try_strptime(complaint_date, '%d-%m-%y')::DATE END AS complaint_date,
    resolution_time::BIGINT AS resolution_time
)
FROM tb_complaint
