-- Applications, companies and requested money that depend on each named key customer or supplier.
WITH apps AS (
    SELECT id, lower(trim(regexp_replace(company_name, '\s+', ' ', 'g'))) AS company,
           regexp_replace(replace(replace(loan_amount, 'Rp ', ''), '.', ''), '^\s+|\s+$', '', 'g') AS digits, key_customers
    FROM loan_applications
),
named AS (
    SELECT DISTINCT id, company, CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+')
                                      THEN TRY_CAST(digits AS DECIMAL(38, 0)) END AS amount,
           lower(trim(regexp_replace(unnest(string_split(key_customers, ';')), '\s+', ' ', 'g'))) AS party
    FROM apps
)
SELECT party, count(*) AS applications, count(DISTINCT nullif(company, '')) AS companies, sum(amount) AS requested_total,
       party IN (SELECT company FROM apps WHERE company IS NOT NULL) AS is_applicant
FROM named WHERE party <> '' GROUP BY party
