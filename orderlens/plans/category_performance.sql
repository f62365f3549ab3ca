-- Lateness and reviews per category of each delivered order's primary line, from 200 orders on.
WITH {audit_orders} SELECT * FROM categories WHERE delivered_orders >= 200
