"""Reference SQL for the ``finance`` queries. Model-based queries have no SQL equivalent."""

from tallytree.plans.common_sql import BILLED_CTE

_TOTAL_COLUMNS = """sum(amount)::DOUBLE AS gross, sum(credited)::DOUBLE AS credit_total,
    sum(amount + credited)::DOUBLE AS net"""

INVOICE_TOTALS = f"""WITH {BILLED_CTE}
SELECT billing_account_id, invoice.month AS invoice_month, currency,
    sum(if(cost_type = 'regular', amount, 0))::DOUBLE AS regular_cost,
    sum(if(cost_type = 'tax', amount, 0))::DOUBLE AS tax_cost,
    sum(if(cost_type IN ('regular', 'tax'), 0, amount))::DOUBLE AS other_cost,
    sum(credited)::DOUBLE AS credit_total, sum(amount + credited)::DOUBLE AS total,
    CASE WHEN bool_and(coalesce(currency_conversion_rate, 0) > 0)
        THEN sum((amount + credited) / currency_conversion_rate) END AS total_usd
FROM billed GROUP BY ALL"""

REDELIVERED_COST = """
WITH charges AS (SELECT * EXCLUDE (ingest_date), count(*) AS deliveries FROM billing GROUP BY ALL)
SELECT billing_account_id, invoice.month AS invoice_month, currency,
    sum(deliveries)::BIGINT AS row_count, sum(deliveries - 1)::BIGINT AS repeated_rows,
    sum(cost::DECIMAL(28, 6) * deliveries)::DOUBLE AS billed_cost,
    sum(cost::DECIMAL(28, 6) * (deliveries - 1))::DOUBLE AS repeated_cost
FROM charges GROUP BY ALL HAVING repeated_rows > 0"""

MONTHLY_CHARGEBACK = f"""WITH {BILLED_CTE},
months AS (
    SELECT ids[1] AS organization_id, ids[2] AS folder_id, currency, usage_month, {_TOTAL_COLUMNS},
        sum(amount + credited) AS exact_net
    FROM billed GROUP BY ALL)
SELECT m.organization_id, m.folder_id, m.currency, m.usage_month, display_name AS folder_name,
    m.gross, m.credit_total, m.net, (m.exact_net - earlier.exact_net)::DOUBLE AS net_change
FROM months m
LEFT JOIN months earlier ON earlier.organization_id IS NOT DISTINCT FROM m.organization_id
    AND earlier.folder_id IS NOT DISTINCT FROM m.folder_id AND earlier.currency = m.currency
    AND earlier.usage_month = m.usage_month - INTERVAL 1 MONTH
LEFT JOIN org_nodes ON node_id = m.folder_id"""

CREDITS_BY_TYPE = f"""WITH {BILLED_CTE},
numbered AS (
    SELECT service.id AS service_id, currency, credits, row_number() OVER () AS billing_row,
        sum(amount) OVER (PARTITION BY service.id, currency)::DOUBLE AS service_gross
    FROM billed)
SELECT service_id, currency, credit.name AS credit_name, count(*) AS credit_count,
    count(DISTINCT billing_row) AS row_count,
    coalesce(sum(credit.amount::DECIMAL(28, 6)), 0)::DOUBLE AS credit_total, service_gross,
    -credit_total / nullif(service_gross, 0) AS discount_rate
FROM (SELECT *, unnest(credits) AS credit FROM numbered) WHERE credit.name IS NOT NULL
GROUP BY service_id, currency, credit.name, service_gross"""

COST_BY_LABEL = f"""WITH {BILLED_CTE},
numbered AS (
    SELECT row_number() OVER () AS billing_row, currency, amount, credited,
        list_filter(labels, lambda pair: pair.key IS NOT NULL) AS pairs
    FROM billed),
labelled AS (
    SELECT DISTINCT * EXCLUDE (pairs), unnest(if(len(pairs) > 0, pairs, [NULL])) AS pair
    FROM numbered)
SELECT pair.key AS label_key, pair.value AS label_value, currency, count(*) AS row_count, {_TOTAL_COLUMNS}
FROM labelled GROUP BY ALL"""

SHARED_COST_ALLOCATION = f"""WITH {BILLED_CTE},
costs AS (
    SELECT billing_account_id, invoice.month AS invoice_month, currency, projectid,
        sum(amount) AS own
    FROM billed GROUP BY ALL),
invoices AS (
    SELECT *, sum(if(projectid IS NULL, own, 0)) OVER invoice AS pool,
        sum(if(projectid IS NOT NULL AND own > 0, own, 0)) OVER invoice AS basis
    FROM costs WINDOW invoice AS (PARTITION BY billing_account_id, invoice_month, currency))
SELECT billing_account_id, invoice_month, currency, projectid, own::DOUBLE AS own_cost,
    if(own > 0, pool::DOUBLE * own / basis, 0) AS allocated
FROM invoices WHERE projectid IS NOT NULL
UNION ALL
SELECT billing_account_id, invoice_month, currency, NULL, 0, pool
FROM invoices WHERE projectid IS NULL AND basis = 0"""

PRORATED_DAILY_COST = """
WITH days AS (
    SELECT *, epoch_us(usage_end_time) - epoch_us(usage_start_time) AS length,
        unnest(range(usage_start_time::DATE::TIMESTAMP,
            greatest(usage_end_time, usage_start_time + INTERVAL 1 MICROSECOND),
            INTERVAL 1 DAY)) AS midnight
    FROM billing)
SELECT billing_account_id, currency, midnight::DATE AS usage_date, count(*) AS row_count,
    sum(cost * if(length <= 0, 1,
        (epoch_us(least(usage_end_time, midnight + INTERVAL 1 DAY))
            - epoch_us(greatest(usage_start_time, midnight))) / length)) AS cost
FROM days GROUP BY ALL"""

LINKED_BILLING_ACCOUNTS = """
WITH RECURSIVE uses AS (SELECT DISTINCT billing_account_id, project.id AS projectid FROM billing),
links AS (
    SELECT DISTINCT a.billing_account_id AS near, b.billing_account_id AS far
    FROM uses a JOIN uses b USING (projectid)),
reach AS (
    SELECT billing_account_id, billing_account_id AS reached FROM uses
    UNION
    SELECT billing_account_id, far FROM reach JOIN links ON near = reached),
grouped AS (SELECT billing_account_id, min(reached) AS group_id FROM reach GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT billing_account_id) AS account_count,
        count(DISTINCT projectid) AS project_count
    FROM grouped JOIN uses USING (billing_account_id) GROUP BY group_id)
SELECT * FROM grouped JOIN sizes USING (group_id)"""

DAILY_COST_TREND = f"""WITH {BILLED_CTE},
spend AS (SELECT ids[1] AS organization_id, currency, usage_date, amount FROM billed),
calendar AS (
    SELECT organization_id, currency,
        unnest(generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY))::DATE, 0
    FROM spend GROUP BY organization_id, currency),
days AS (
    SELECT organization_id, currency, usage_date, sum(amount) AS amount
    FROM (SELECT * FROM spend UNION ALL SELECT * FROM calendar) GROUP BY ALL)
SELECT organization_id, currency, usage_date, amount::DOUBLE AS cost,
    sum(amount) OVER (PARTITION BY organization_id, currency, date_trunc('month', usage_date)
        ORDER BY usage_date)::DOUBLE AS month_to_date,
    sum(amount) OVER (PARTITION BY organization_id, currency
        ORDER BY usage_date RANGE INTERVAL 6 DAYS PRECEDING)::DOUBLE AS last_7_days
FROM days"""

COST_SPIKES = f"""WITH {BILLED_CTE},
days AS (
    SELECT projectid, currency, usage_date, sum(amount)::DECIMAL(30, 7) AS amount
    FROM billed GROUP BY ALL)
SELECT projectid, currency, today.usage_date, today.amount::DOUBLE AS cost,
    median(earlier.amount)::DOUBLE AS baseline, count(*) AS history_days
FROM days today JOIN days earlier USING (projectid, currency)
WHERE today.usage_date - earlier.usage_date BETWEEN 1 AND 28
GROUP BY projectid, currency, today.usage_date, today.amount
HAVING count(*) >= 7 AND median(earlier.amount) > 0 AND today.amount > 3 * median(earlier.amount)"""

LATE_COST_REPORT = f"""WITH {BILLED_CTE},
lags AS (
    SELECT usage_month, currency, (ingest_date - usage_end_time::DATE)::INT AS lag_days,
        count(*) AS row_count, sum(amount) AS amount
    FROM billed GROUP BY ALL)
SELECT * EXCLUDE (amount), amount::DOUBLE AS cost, sum(amount) OVER so_far::DOUBLE AS arrived_cost,
    sum(amount) OVER so_far / nullif(sum(amount) OVER whole, 0) AS arrived_share
FROM lags
WINDOW whole AS (PARTITION BY usage_month, currency),
    so_far AS (PARTITION BY usage_month, currency ORDER BY lag_days)"""

DAILY_COST_MERGE = f"""WITH {BILLED_CTE}
SELECT projectid, currency, usage_date, count(*) AS row_count, sum(amount)::DOUBLE AS cost,
    max(ingest_date) AS last_ingest_date,
    CASE WHEN bool_and(ingest_date < '2019-05-22') THEN 'kept'
        WHEN bool_and(ingest_date >= '2019-05-22') THEN 'inserted' ELSE 'updated' END AS status
FROM billed GROUP BY ALL"""

COST_CHANGE_BREAKDOWN = f"""WITH {BILLED_CTE},
monthly AS (
    SELECT billing_account_id, currency, [sku.id] AS item, usage_month, sum(amount) AS now,
        sum(usage.amount_in_pricing_units) AS units_now
    FROM billed GROUP BY ALL),
earlier AS (
    SELECT billing_account_id, currency, item,
        (usage_month + INTERVAL 1 MONTH)::DATE AS usage_month, now AS was, units_now AS units_were
    FROM monthly WHERE monthly.usage_month < (SELECT max(usage_month) FROM billed)),
compared AS (
    SELECT *,
        if(units_now > 0 AND units_were > 0, now - was * (units_now / units_were), 0) AS dearer
    FROM monthly FULL JOIN earlier USING (billing_account_id, currency, item, usage_month))
SELECT billing_account_id, currency, usage_month, coalesce(sum(was), 0)::DOUBLE AS previous_cost,
    coalesce(sum(now), 0)::DOUBLE AS cost, sum(if(was IS NULL, now, 0))::DOUBLE AS started,
    sum(if(now IS NULL, -was, 0))::DOUBLE AS stopped,
    coalesce(sum(now - was - dearer), 0) AS volume, sum(dearer) AS price
FROM compared GROUP BY ALL"""

# Evaluates each day's spend as a candidate commitment and picks the smallest that maximizes savings.
COMMITMENT_PLAN = f"""WITH {BILLED_CTE},
days AS (
    SELECT billing_account_id, currency, [service.id] AS item, sum(amount) AS used
    FROM billed WHERE usage_date > (SELECT max(usage_date) - 60 FROM billed)
    GROUP BY billing_account_id, currency, item, usage_date HAVING used > 0),
options AS (SELECT DISTINCT billing_account_id, currency, item, used AS level FROM days),
outcomes AS (
    SELECT billing_account_id, currency, item, level, sum(used) AS total,
        sum(least(used, level)) AS within, within - 0.7 * 60 * level AS gain
    FROM options JOIN days USING (billing_account_id, currency, item)
    GROUP BY billing_account_id, currency, item, level)
SELECT billing_account_id, currency, item[1] AS service_id, level::DOUBLE AS daily_commitment,
    total::DOUBLE AS spend, within::DOUBLE AS covered, within / (60 * level) AS utilization,
    gain::DOUBLE AS saving
FROM outcomes WHERE gain > 0
QUALIFY row_number() OVER (
    PARTITION BY billing_account_id, currency, item ORDER BY gain DESC, level) = 1"""

USAGE_INVOICE_RECONCILIATION = """WITH charges AS (
    SELECT billing_account_id, currency, date_trunc('month', usage_start_time)::DATE AS used_in,
        CASE WHEN regexp_full_match(invoice.month, '[0-9]{6}') AND invoice.month >= '1900'
            THEN try_cast(invoice.month[:4] || '-' || invoice.month[5:] || '-01' AS DATE)
        END AS billed_in,
        cost::DECIMAL(28, 6) + coalesce(list_sum(
            [c.amount::DECIMAL(28, 6) FOR c IN credits IF c.name IS NOT NULL]), 0) AS net
    FROM billing),
entries AS (
    SELECT *, used_in AS month, net AS used, 0 AS invoiced FROM charges
    UNION ALL
    SELECT *, billed_in, 0, net FROM charges WHERE billed_in IS NOT NULL)
SELECT billing_account_id, currency, month, sum(used)::DOUBLE AS used,
    sum(if(used_in != billed_in, invoiced, 0))::DOUBLE AS carried_in,
    sum(if(used_in != billed_in, used, 0))::DOUBLE AS carried_out,
    sum(if(billed_in IS NULL, used, 0))::DOUBLE AS uninvoiced, sum(invoiced)::DOUBLE AS invoiced,
    (sum(sum(used - invoiced))
        OVER (PARTITION BY billing_account_id, currency ORDER BY month))::DOUBLE AS open_balance
FROM entries GROUP BY billing_account_id, currency, month"""
