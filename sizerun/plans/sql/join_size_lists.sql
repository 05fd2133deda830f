-- Both size lists with bare commas.
SELECT listing_id,
       coalesce(regexp_replace(total_sizes, ',[[:space:]]*', ',', 'g'), '') AS total_sizes,
       coalesce(regexp_replace(available_size, ',[[:space:]]*', ',', 'g'), '') AS available_size
FROM listings
