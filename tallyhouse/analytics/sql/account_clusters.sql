-- The smallest key is passed from neighbour to neighbour until nothing changes.
WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT account_rk, counterparty_rk FROM posting_legs),
labels(account_rk, cluster_rk) USING KEY (account_rk) AS (
    SELECT DISTINCT account_rk, account_rk FROM links
    UNION ALL
    SELECT known.account_rk, min(labels.cluster_rk)
    FROM labels
    JOIN links USING (account_rk)
    JOIN recurring.labels AS known ON known.account_rk = counterparty_rk
    WHERE labels.cluster_rk < known.cluster_rk
    GROUP BY known.account_rk
)
SELECT *, count(*) OVER (PARTITION BY cluster_rk) AS cluster_accounts FROM labels
