-- Cleaned application table: text ids, contact renamed, loan amount read as whole rupiah.
SELECT
    CAST(id AS VARCHAR) AS id,
    company_name, business_name, business_type, industry, incorporation_date, business_address,
    contact_info AS phone_number,
    num_employees, key_customers, main_products,
    CASE WHEN regexp_full_match(
              regexp_replace(replace(replace(loan_amount, 'Rp ', ''), '.', ''), '^\s+|\s+$', '', 'g'),
              '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(replace(replace(loan_amount, 'Rp ', ''), '.', ''), '^\s+|\s+$', '', 'g')
                       AS DECIMAL(38, 0))
    END AS loan_amount_numeric,
    loan_purpose, raw_payload, file_hash, created_at
FROM loan_applications
