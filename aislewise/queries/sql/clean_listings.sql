-- uses: judged_listings
SELECT * EXCLUDE (reason) FROM judged_listings WHERE reason IS NULL
