SELECT * FROM atrasos
