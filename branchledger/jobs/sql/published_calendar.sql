SELECT * FROM tb_dim_date
