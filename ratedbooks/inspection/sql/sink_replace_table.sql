SELECT * FROM latest_approved_rating
