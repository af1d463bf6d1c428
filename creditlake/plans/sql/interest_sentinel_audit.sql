-- Raw loans whose interest is the text null.
SELECT * FROM loans WHERE interest = 'null'
