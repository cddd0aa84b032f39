-- The shredded rows of the poller that sees much set-code traffic.
SELECT * FROM delegation_txs
