SELECT * EXCLUDE (record_created_datetime, record_modifed_datetime) FROM tb_customer_account
