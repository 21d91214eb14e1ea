-- The gross cost and the projects of the folders with one name.
--
--   tallytree sql examples/folder_cost.sql --data /data/estate \
--       --using billing build_dimensions --set name=Retail
SELECT
    sum(billing.cost) AS total_cost,
    count(DISTINCT folders.projectid) AS project_count
FROM billing
JOIN build_dimensions AS folders ON billing.project.id = folders.projectid
WHERE folders.folder_name = :name
