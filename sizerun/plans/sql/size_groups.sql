-- Every size in use, with its group.
SELECT size, size_group, count(*) AS n_tokens FROM size_group GROUP BY ALL
