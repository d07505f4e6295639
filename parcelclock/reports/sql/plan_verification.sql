SELECT * FROM verified
