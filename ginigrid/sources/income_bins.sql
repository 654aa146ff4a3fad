-- The income bins with their inclusive limits. Bin 0, the total, matches no income.
SELECT * FROM (VALUES
    (0, 'All households', NULL, NULL),
    (1, '< $10,000', -1e30, 9999),
    (2, '$10,000 to $14,999', 10000, 14999),
    (3, '$15,000 to $19,999', 15000, 19999),
    (4, '$20,000 to $24,999', 20000, 24999),
    (5, '$25,000 to $29,999', 25000, 29999),
    (6, '$30,000 to $34,999', 30000, 34999),
    (7, '$35,000 to $39,999', 35000, 39999),
    (8, '$40,000 to $44,999', 40000, 44999),
    (9, '$45,000 to $49,999', 45000, 49999),
    (10, '$50,000 to $59,999', 50000, 59999),
    (11, '$60,000 to $74,999', 60000, 74999),
    (12, '$75,000 to $99,999', 75000, 99999),
    (13, '$100,000 to $124,999', 100000, 124999),
    (14, '$125,000 to $149,999', 125000, 149999),
    (15, '$150,000 to $199,999', 150000, 199999),
    (16, '$200,000 or more', 200000, 1e30)
) AS bins(bin_id, inc_group, lowest, highest)
