SELECT cid, count(*) AS n_countries, list_sort(list(cntry)) AS countries
FROM (SELECT DISTINCT cid, cntry FROM s_locations WHERE cid IS NOT NULL AND cntry <> 'n/a')
GROUP BY cid
HAVING count(*) > 1
