SELECT * FROM tel
