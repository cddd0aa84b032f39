-- uses: dumps_to_mempool_tables
SELECT * FROM dumps_to_mempool_tables
