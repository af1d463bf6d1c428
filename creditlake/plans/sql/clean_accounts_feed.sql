-- Every raw row, cleaned.
WITH {cleaned}
SELECT * FROM c_accounts
