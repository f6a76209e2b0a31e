SELECT * FROM submissions p SEMI JOIN solution s ON s.id IS NOT DISTINCT FROM p.id
