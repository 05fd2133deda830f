-- Each retailer's live offers by status.
SELECT retailer, count(*) AS live_offers, count(*) FILTER (status = 'OK') AS ok_offers,
       count(*) FILTER (status = 'Warning') AS warning_offers,
       count(*) FILTER (status = 'Sanction') AS sanction_offers,
       count(*) FILTER (total_sizes IS NULL) AS unscored_offers
FROM current_versions
GROUP BY retailer
