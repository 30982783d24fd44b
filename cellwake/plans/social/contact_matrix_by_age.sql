-- uses: contacts
SELECT day, coalesce(a.age_band, 'unknown') AS age_band,
    coalesce(b.age_band, 'unknown') AS other_band, count(*) AS n_contacts
FROM contacts c
LEFT JOIN subscribers a ON a.user_id = c.user_id
LEFT JOIN subscribers b ON b.user_id = c.other_id
GROUP BY ALL
