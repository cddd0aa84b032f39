-- uses: distinct_transactions
WITH txs AS (
    SELECT first_seen::DATE AS first_date, tx_type, CASE WHEN tx_type = 4 THEN from_address END AS sender
    FROM distinct_transactions
), debuts AS (
    SELECT min(first_date) AS debut FROM txs WHERE sender IS NOT NULL GROUP BY sender
)
SELECT first_date, count(*) AS new_txs, count(*) FILTER (tx_type = 4) AS set_code_txs,
       set_code_txs / new_txs AS set_code_share, count(DISTINCT sender) AS set_code_senders,
       (SELECT count(*) FROM debuts WHERE debut = first_date) AS first_time_senders,
       (SELECT count(*) FROM debuts WHERE debut <= first_date) AS senders_to_date
FROM txs
GROUP BY first_date
