SELECT * FROM splits
