-- uses: bronze_ingest
SELECT * FROM bronze_ingest
