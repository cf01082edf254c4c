SELECT * FROM completed
