-- Each distinct campaign once.
SELECT DISTINCT
    dscnt_start_date, dscnt_end_date, dscnt_value, dscnt_desc, dscnt_ctgry, dscnt_sub_ctgry
FROM typed_discounts
