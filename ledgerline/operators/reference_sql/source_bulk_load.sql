-- Load counts per table: exact copies load once; rows breaking a rule, or naming a parent row that did not load, are quarantined.
WITH
ud AS (SELECT DISTINCT * FROM users),
uk AS (SELECT user_id FROM ud GROUP BY 1 HAVING count(*) > 1),
uq AS (
    SELECT * FROM ud WHERE user_id IS NULL OR full_name IS NULL OR email IS NULL OR country IS NULL OR age_band IS NULL
        OR income_band IS NULL OR employment_status IS NULL OR signup_date IS NULL OR created_at IS NULL
        OR age_band NOT IN ('18-25', '26-35', '36-45', '46-55', '56+') OR income_band NOT IN ('low', 'mid', 'high')
        OR user_id IN (SELECT user_id FROM uk)
),
ul AS (SELECT * FROM ud EXCEPT SELECT * FROM uq),
cd AS (SELECT DISTINCT * FROM categories),
ck AS (SELECT category_id FROM cd GROUP BY 1 HAVING count(*) > 1),
cq AS (
    SELECT * FROM cd WHERE category_id IS NULL OR name IS NULL OR kind IS NULL OR kind NOT IN ('expense', 'income')
        OR category_id IN (SELECT category_id FROM ck)
),
cl AS (SELECT * FROM cd EXCEPT SELECT * FROM cq),
md AS (SELECT DISTINCT * FROM merchants),
mk AS (SELECT merchant_id FROM md GROUP BY 1 HAVING count(*) > 1),
mq AS (
    SELECT * FROM md WHERE merchant_id IS NULL OR name IS NULL OR default_category_id IS NULL
        OR merchant_id IN (SELECT merchant_id FROM mk)
        OR default_category_id NOT IN (SELECT category_id FROM cl)
),
ml AS (SELECT * FROM md EXCEPT SELECT * FROM mq),
ad AS (SELECT DISTINCT * FROM accounts),
ak AS (SELECT account_id FROM ad GROUP BY 1 HAVING count(*) > 1),
aq AS (
    SELECT * FROM ad WHERE account_id IS NULL OR user_id IS NULL OR account_type IS NULL OR institution IS NULL
        OR currency IS NULL OR opened_at IS NULL OR is_active IS NULL
        OR account_type NOT IN ('checking', 'savings', 'credit_card', 'investment')
        OR account_id IN (SELECT account_id FROM ak) OR user_id NOT IN (SELECT user_id FROM ul)
),
al AS (SELECT * FROM ad EXCEPT SELECT * FROM aq),
td AS (SELECT DISTINCT * FROM transactions),
tk AS (SELECT transaction_id FROM td GROUP BY 1 HAVING count(*) > 1),
tq AS (
    SELECT * FROM td WHERE transaction_id IS NULL OR account_id IS NULL OR txn_ts IS NULL OR amount IS NULL
        OR direction IS NULL OR category_id IS NULL OR currency IS NULL
        OR direction NOT IN ('debit', 'credit') OR amount <= 0
        OR transaction_id IN (SELECT transaction_id FROM tk)
        OR account_id NOT IN (SELECT account_id FROM al) OR category_id NOT IN (SELECT category_id FROM cl)
        OR (merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM ml))
),
bd AS (SELECT DISTINCT * FROM budgets),
bk AS (SELECT budget_id FROM bd GROUP BY 1 HAVING count(*) > 1),
bq AS (
    SELECT * FROM bd WHERE budget_id IS NULL OR user_id IS NULL OR category_id IS NULL OR period_month IS NULL
        OR limit_amount IS NULL OR currency IS NULL OR limit_amount <= 0
        OR budget_id IN (SELECT budget_id FROM bk)
        OR user_id NOT IN (SELECT user_id FROM ul) OR category_id NOT IN (SELECT category_id FROM cl)
),
sd AS (SELECT DISTINCT * FROM account_balances),
sk AS (SELECT account_id, as_of_date FROM sd GROUP BY 1, 2 HAVING count(*) > 1),
sq AS (
    SELECT * FROM sd WHERE account_id IS NULL OR as_of_date IS NULL OR balance IS NULL
        OR (account_id, as_of_date) IN (SELECT (account_id, as_of_date) FROM sk)
        OR account_id NOT IN (SELECT account_id FROM al)
),
hd AS (SELECT DISTINCT * FROM holdings),
hk AS (SELECT holding_id FROM hd GROUP BY 1 HAVING count(*) > 1),
hq AS (
    SELECT * FROM hd WHERE holding_id IS NULL OR account_id IS NULL OR symbol IS NULL OR asset_class IS NULL
        OR quantity IS NULL OR cost_basis IS NULL OR market_value IS NULL OR as_of_date IS NULL
        OR asset_class NOT IN ('equity', 'etf', 'crypto', 'bond', 'cash')
        OR holding_id IN (SELECT holding_id FROM hk) OR account_id NOT IN (SELECT account_id FROM al)
),
c(table_name, rows_in, rows_distinct, rows_quarantined) AS (
    SELECT 'users', (SELECT count(*) FROM users), (SELECT count(*) FROM ud), (SELECT count(*) FROM uq)
    UNION ALL SELECT 'categories', (SELECT count(*) FROM categories), (SELECT count(*) FROM cd), (SELECT count(*) FROM cq)
    UNION ALL SELECT 'merchants', (SELECT count(*) FROM merchants), (SELECT count(*) FROM md), (SELECT count(*) FROM mq)
    UNION ALL SELECT 'accounts', (SELECT count(*) FROM accounts), (SELECT count(*) FROM ad), (SELECT count(*) FROM aq)
    UNION ALL SELECT 'transactions', (SELECT count(*) FROM transactions), (SELECT count(*) FROM td), (SELECT count(*) FROM tq)
    UNION ALL SELECT 'budgets', (SELECT count(*) FROM budgets), (SELECT count(*) FROM bd), (SELECT count(*) FROM bq)
    UNION ALL SELECT 'account_balances', (SELECT count(*) FROM account_balances), (SELECT count(*) FROM sd), (SELECT count(*) FROM sq)
    UNION ALL SELECT 'holdings', (SELECT count(*) FROM holdings), (SELECT count(*) FROM hd), (SELECT count(*) FROM hq)
)
SELECT table_name, rows_in, rows_in - rows_distinct AS rows_duplicate, rows_quarantined,
       rows_distinct - rows_quarantined AS rows_loaded
FROM c
