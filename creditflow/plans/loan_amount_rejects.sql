-- Applications whose loan amount does not read as a whole rupiah number.
SELECT id, company_name, loan_amount
FROM loan_applications
WHERE loan_amount IS NULL
   OR NOT regexp_full_match(
        regexp_replace(replace(replace(loan_amount, 'Rp ', ''), '.', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
   OR TRY_CAST(regexp_replace(replace(replace(loan_amount, 'Rp ', ''), '.', ''), '^\s+|\s+$', '', 'g')
               AS DECIMAL(38, 0)) IS NULL
