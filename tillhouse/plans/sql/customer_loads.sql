-- Each customer's newest version at each load time; `attributes` holds its typed values.
SELECT *, to_json(struct_pack(
    cstmr_name, cstmr_email, cstmr_tel, cstmr_city, cstmr_cntry, cstmr_gender, cstmr_birthdate,
    cstmr_job_title
))::VARCHAR AS attributes
FROM typed_customers
QUALIFY 1 = row_number() OVER (
    PARTITION BY cstmr_id, created_at ORDER BY
        batch_id DESC, cstmr_name DESC, cstmr_email DESC, cstmr_tel DESC, cstmr_city DESC,
        cstmr_cntry DESC, cstmr_gender DESC, stored.cstmr_birthdate DESC, cstmr_job_title DESC)
