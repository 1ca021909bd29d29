-- Detail rows and their subtotals in one table.
-- uses: retention_details, retention_subtotals
FROM retention_details UNION ALL BY NAME FROM retention_subtotals
