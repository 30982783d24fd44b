-- However the deliveries are grouped, the table ends up as the stays of all records.
-- uses: user_stays
SELECT * FROM user_stays
