-- with: lineage
SELECT * FROM lineage
