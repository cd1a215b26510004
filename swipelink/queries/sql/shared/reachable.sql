-- Every b that can be reached from each a along the links $1, which go both ways and from each node to itself.
WITH RECURSIVE paths AS (SELECT a, b FROM $1 UNION SELECT p.a, l.b FROM paths p JOIN $1 l ON p.b = l.a)
SELECT * FROM paths
