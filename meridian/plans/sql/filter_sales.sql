SELECT * FROM purchases WHERE quantity > 0 AND country = 'Italy'
