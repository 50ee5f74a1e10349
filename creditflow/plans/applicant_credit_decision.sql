-- Normalised weighted score, grade, terms and borrower label of every matched applicant.
WITH parsed AS (
    SELECT
        NULLIF(regexp_extract(file_name, '[0-9a-f]{8}'), '') AS doc_key,
        file_name, extracted_layout,
        CAST(left(processed_at, 23) AS TIMESTAMP)
            - to_minutes((CASE WHEN substr(processed_at, 25, 1) = '-' THEN -1 ELSE 1 END)
                         * (CAST(substr(processed_at, 26, 2) AS BIGINT) * 60 + CAST(substr(processed_at, 28, 2) AS BIGINT)))
            AS processed_at
    FROM ocr_ledger
    WHERE processing_status = 'PROCESSED'
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY processed_at DESC, file_name DESC) AS rn
        FROM parsed WHERE doc_key IS NOT NULL
    ) WHERE rn = 1
),
joined AS (
    SELECT CAST(a.id AS VARCHAR) AS id, a.company_name, l.extracted_layout
    FROM loan_applications a
    JOIN latest l ON left(a.file_hash, 8) = l.doc_key
),
split_lines AS (
    SELECT id, unnest(parts) AS raw_line, unnest(range(1, len(parts) + 1)) AS pos
    FROM (SELECT id, string_split_regex(extracted_layout, '\r\n|\r|\n') AS parts FROM joined)
),
lines AS (
    SELECT id, pos, regexp_replace(raw_line, '^\s+|\s+$', '', 'g') AS line FROM split_lines
),
labelled AS (
    SELECT
        id, pos,
        CASE WHEN regexp_full_match(line, '\|[^|]*\|[^|]*\|')
                 THEN lower(regexp_replace(regexp_extract(line, '^\|([^|]*)\|', 1), '^\s+|\s+$', '', 'g'))
             WHEN strpos(line, ':') > 0
                 THEN lower(regexp_extract(line, '^([^:]*):', 1))
        END AS label,
        CASE WHEN regexp_full_match(line, '\|[^|]*\|[^|]*\|')
                 THEN regexp_extract(line, '^\|[^|]*\|([^|]*)\|$', 1)
             ELSE regexp_extract(line, '^[^:]*:(.*)$', 1)
        END AS amount_text
    FROM lines
),
first_lines AS (
    SELECT id, label, arg_min(amount_text, pos) AS amount_text
    FROM labelled
    WHERE label IN ('revenue', 'gross profit', 'operating expenses', 'operating income', 'net income',
                    'current assets', 'total assets', 'current liabilities', 'total liabilities', 'equity',
                    'operating cash flow', 'cash obligations')
    GROUP BY id, label
),
amounts AS (
    SELECT id, label,
           regexp_replace(replace(replace(amount_text, 'Rp ', ''), '.', ''), '^\s+|\s+$', '', 'g') AS t
    FROM first_lines
),
figures AS (
    SELECT id, label, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS DECIMAL(38, 0)) END AS v
    FROM amounts
),
items AS (
    SELECT
        j.id,
        max(f.v) FILTER (WHERE f.label = 'revenue') AS revenue,
        max(f.v) FILTER (WHERE f.label = 'gross profit') AS gross_profit,
        max(f.v) FILTER (WHERE f.label = 'operating expenses') AS operating_expenses,
        max(f.v) FILTER (WHERE f.label = 'operating income') AS operating_income,
        max(f.v) FILTER (WHERE f.label = 'net income') AS net_income,
        max(f.v) FILTER (WHERE f.label = 'current assets') AS current_assets,
        max(f.v) FILTER (WHERE f.label = 'total assets') AS total_assets,
        max(f.v) FILTER (WHERE f.label = 'current liabilities') AS current_liabilities,
        max(f.v) FILTER (WHERE f.label = 'total liabilities') AS total_liabilities,
        max(f.v) FILTER (WHERE f.label = 'equity') AS equity,
        max(f.v) FILTER (WHERE f.label = 'operating cash flow') AS operating_cash_flow,
        max(f.v) FILTER (WHERE f.label = 'cash obligations') AS cash_obligations
    FROM joined j
    LEFT JOIN figures f ON f.id = j.id
    GROUP BY j.id
)
,
h AS (
    SELECT id,
        CAST(revenue AS HUGEINT) AS rev, CAST(gross_profit AS HUGEINT) AS gp,
        CAST(operating_expenses AS HUGEINT) AS opex, CAST(operating_income AS HUGEINT) AS oi,
        CAST(net_income AS HUGEINT) AS ni, CAST(current_assets AS HUGEINT) AS ca,
        CAST(total_assets AS HUGEINT) AS ta, CAST(current_liabilities AS HUGEINT) AS cl,
        CAST(total_liabilities AS HUGEINT) AS tl, CAST(equity AS HUGEINT) AS eq,
        CAST(operating_cash_flow AS HUGEINT) AS ocf, CAST(cash_obligations AS HUGEINT) AS co,
        (revenue IS NULL AND gross_profit IS NULL AND operating_expenses IS NULL AND operating_income IS NULL
         AND net_income IS NULL AND current_assets IS NULL AND total_assets IS NULL AND current_liabilities IS NULL
         AND total_liabilities IS NULL AND equity IS NULL AND operating_cash_flow IS NULL
         AND cash_obligations IS NULL) AS none_found
    FROM items
),
points AS (
    SELECT id, none_found,
        -- profitability: net margin and return on assets
        (CASE WHEN rev > 0 AND ni IS NOT NULL THEN
              CASE WHEN 100 * ni >= 15 * rev THEN 30 WHEN 100 * ni >= 10 * rev THEN 25 WHEN 100 * ni >= 5 * rev THEN 20
                   WHEN 100 * ni >= 2 * rev THEN 15 WHEN ni >= 0 THEN 10 ELSE 0 END ELSE 0 END)
      + (CASE WHEN ta > 0 AND ni IS NOT NULL THEN
              CASE WHEN 100 * ni >= 15 * ta THEN 20 WHEN 100 * ni >= 10 * ta THEN 16 WHEN 100 * ni >= 5 * ta THEN 12
                   WHEN 100 * ni >= 2 * ta THEN 8 WHEN ni >= 0 THEN 4 ELSE 0 END ELSE 0 END) AS p,
        -- liquidity: current ratio
        (CASE WHEN cl > 0 AND ca IS NOT NULL THEN
              CASE WHEN 10 * ca >= 20 * cl THEN 40 WHEN 10 * ca >= 15 * cl THEN 32 WHEN 10 * ca >= 12 * cl THEN 24
                   WHEN 10 * ca >= 10 * cl THEN 16 WHEN 10 * ca >= 8 * cl THEN 8 ELSE 0 END ELSE 0 END) AS l,
        -- solvency: debt to equity and debt to assets
        (CASE WHEN eq > 0 AND tl IS NOT NULL THEN
              CASE WHEN 10 * tl <= 5 * eq THEN 40 WHEN 10 * tl <= 10 * eq THEN 32 WHEN 10 * tl <= 15 * eq THEN 24
                   WHEN 10 * tl <= 20 * eq THEN 16 WHEN 10 * tl <= 30 * eq THEN 8 ELSE 0 END ELSE 0 END)
      + (CASE WHEN ta > 0 AND tl IS NOT NULL THEN
              CASE WHEN 100 * tl <= 30 * ta THEN 20 WHEN 100 * tl <= 50 * ta THEN 16 WHEN 100 * tl <= 60 * ta THEN 12
                   WHEN 100 * tl <= 70 * ta THEN 8 WHEN 100 * tl <= 80 * ta THEN 4 ELSE 0 END ELSE 0 END) AS s,
        -- cash flow: operating cash flow ratio, positive flow, adequacy
        (CASE WHEN cl > 0 AND ocf IS NOT NULL THEN
              CASE WHEN 10 * ocf >= 5 * cl THEN 30 WHEN 10 * ocf >= 3 * cl THEN 24 WHEN 10 * ocf >= 2 * cl THEN 18
                   WHEN 10 * ocf >= 1 * cl THEN 12 WHEN ocf >= 0 THEN 6 ELSE 0 END ELSE 0 END)
      + (CASE WHEN ocf > 0 THEN 20 ELSE 0 END)
      + (CASE WHEN co > 0 AND ocf IS NOT NULL THEN
              CASE WHEN 10 * ocf >= 10 * co THEN 10 WHEN 10 * ocf >= 8 * co THEN 8 WHEN 10 * ocf >= 6 * co THEN 6
                   WHEN 10 * ocf >= 4 * co THEN 4 ELSE 0 END ELSE 0 END) AS c,
        -- growth: revenue scale and profit flags
        (CASE WHEN rev IS NULL THEN 0 WHEN rev > 1000000000 THEN 25 WHEN rev >= 500000000 THEN 20
              WHEN rev >= 200000000 THEN 15 WHEN rev >= 100000000 THEN 10 ELSE 5 END)
      + (CASE WHEN ni > 0 THEN 15 ELSE 0 END) + (CASE WHEN oi > 0 THEN 10 ELSE 0 END)
      + (CASE WHEN gp > 0 THEN 5 ELSE 0 END) AS g,
        -- efficiency: asset turnover and operating expense ratio
        (CASE WHEN ta > 0 AND rev IS NOT NULL THEN
              CASE WHEN 10 * rev >= 15 * ta THEN 60 WHEN 10 * rev >= 12 * ta THEN 48 WHEN 10 * rev >= 10 * ta THEN 36
                   WHEN 10 * rev >= 8 * ta THEN 24 WHEN 10 * rev >= 5 * ta THEN 12 ELSE 0 END ELSE 0 END)
      + (CASE WHEN rev > 0 AND opex IS NOT NULL THEN
              CASE WHEN 100 * opex <= 20 * rev THEN 40 WHEN 100 * opex <= 30 * rev THEN 32
                   WHEN 100 * opex <= 40 * rev THEN 24 WHEN 100 * opex <= 50 * rev THEN 16
                   WHEN 100 * opex <= 60 * rev THEN 8 ELSE 0 END ELSE 0 END) AS e
    FROM h
),
areas AS (
    SELECT id,
        CAST(CASE WHEN NOT none_found THEN p END AS INTEGER) AS profitability,
        CAST(CASE WHEN NOT none_found THEN l END AS INTEGER) AS liquidity,
        CAST(CASE WHEN NOT none_found THEN s END AS INTEGER) AS solvency,
        CAST(CASE WHEN NOT none_found THEN c END AS INTEGER) AS cash_flow,
        CAST(CASE WHEN NOT none_found THEN g END AS INTEGER) AS growth,
        CAST(CASE WHEN NOT none_found THEN e END AS INTEGER) AS efficiency
    FROM points
)
,
units AS (
    SELECT a.id, j.company_name,
        330 * profitability + 330 * liquidity + 220 * solvency + 165 * cash_flow + 120 * growth + 66 * efficiency
            AS score_units
    FROM areas a JOIN joined j ON j.id = a.id
),
graded AS (
    SELECT id, company_name, CAST(score_units AS INTEGER) AS score_units,
           CAST(score_units // 660 AS INTEGER) AS score
    FROM units
)
SELECT
    id, company_name, score_units, score,
    CASE WHEN score >= 85 THEN 'A' WHEN score >= 70 THEN 'B' WHEN score >= 55 THEN 'C'
         WHEN score >= 40 THEN 'D' WHEN score >= 0 THEN 'F' END AS grade,
    CAST(CASE WHEN score >= 85 THEN 8 WHEN score >= 70 THEN 12 WHEN score >= 55 THEN 18 WHEN score >= 40 THEN 24 END
         AS INTEGER) AS interest_rate_pct,
    CAST(CASE WHEN score >= 85 THEN 70 WHEN score >= 70 THEN 50 WHEN score >= 55 THEN 30 WHEN score >= 40 THEN 20 END
         AS INTEGER) AS loan_to_value_pct,
    CAST(CASE WHEN score >= 85 THEN 36 WHEN score >= 70 THEN 24 WHEN score >= 55 THEN 12 WHEN score >= 40 THEN 6 END
         AS INTEGER) AS term_months,
    CASE WHEN score >= 50 THEN 'Good Borrower' WHEN score < 50 THEN 'Bad Borrower' END AS classify_borrower
FROM graded
