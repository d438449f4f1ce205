-- XXH64 with seed 42 of each transaction id's UTF-8 bytes, as a signed
-- 64-bit integer (the hash that attributes unmatched sales to customers).
-- Arithmetic is done in UHUGEINT and reduced modulo 2^64. Follows the
-- published XXH64 steps for inputs shorter than 32 bytes: 8-byte lanes, one
-- 4-byte lane, single bytes, then the avalanche.
-- Primes: 11400714785074694791, 14029467366897019727, 1609587929392839161,
-- 9650029242287828579, 2870177450012600261.
WITH ids AS (
    SELECT DISTINCT transaction_id, hex(encode(transaction_id)) AS hx, octet_length(encode(transaction_id)) AS n
    FROM silver_transactions
    WHERE octet_length(encode(transaction_id)) < 32
),
lanes AS (
    SELECT transaction_id, n,
        list_transform(range(n // 8), lambda j: ('0x' || array_to_string(list_transform(range(7, -1, -1), lambda k: substr(hx, 2 * (8 * j + k) + 1, 2)), ''))::UHUGEINT) AS l8,
        CASE WHEN n % 8 >= 4 THEN ('0x' || array_to_string(list_transform(range(3, -1, -1), lambda k: substr(hx, 2 * ((n // 8) * 8 + k) + 1, 2)), ''))::UHUGEINT END AS l4,
        list_transform(range((n // 8) * 8 + CASE WHEN n % 8 >= 4 THEN 4 ELSE 0 END, n), lambda i: ('0x' || substr(hx, 2 * i + 1, 2))::UHUGEINT) AS tail
    FROM ids
),
after_lanes AS (
    SELECT transaction_id, l4, tail,
        list_reduce(list_prepend(((42 + 2870177450012600261 + n)::UHUGEINT & 18446744073709551615::UHUGEINT), l8), lambda h, x: ((((((((((xor(h, ((((((((((x) * 14029467366897019727::UHUGEINT) & 18446744073709551615::UHUGEINT)) << 31::UHUGEINT) | (((((x) * 14029467366897019727::UHUGEINT) & 18446744073709551615::UHUGEINT)) >> 33::UHUGEINT)) & 18446744073709551615::UHUGEINT)) * 11400714785074694791::UHUGEINT) & 18446744073709551615::UHUGEINT))) << 27::UHUGEINT) | ((xor(h, ((((((((((x) * 14029467366897019727::UHUGEINT) & 18446744073709551615::UHUGEINT)) << 31::UHUGEINT) | (((((x) * 14029467366897019727::UHUGEINT) & 18446744073709551615::UHUGEINT)) >> 33::UHUGEINT)) & 18446744073709551615::UHUGEINT)) * 11400714785074694791::UHUGEINT) & 18446744073709551615::UHUGEINT))) >> 37::UHUGEINT)) & 18446744073709551615::UHUGEINT)) * 11400714785074694791::UHUGEINT) & 18446744073709551615::UHUGEINT)) + 9650029242287828579::UHUGEINT) & 18446744073709551615::UHUGEINT)) AS h
    FROM lanes
),
after_word AS (
    SELECT transaction_id, tail, CASE WHEN l4 IS NULL THEN h ELSE ((((((((((xor(h, (((l4) * 11400714785074694791::UHUGEINT) & 18446744073709551615::UHUGEINT))) << 23::UHUGEINT) | ((xor(h, (((l4) * 11400714785074694791::UHUGEINT) & 18446744073709551615::UHUGEINT))) >> 41::UHUGEINT)) & 18446744073709551615::UHUGEINT)) * 14029467366897019727::UHUGEINT) & 18446744073709551615::UHUGEINT)) + 1609587929392839161::UHUGEINT) & 18446744073709551615::UHUGEINT) END AS h
    FROM after_lanes
),
after_bytes AS (
    SELECT transaction_id, list_reduce(list_prepend(h, tail), lambda h, x: (((((((xor(h, (((x) * 2870177450012600261::UHUGEINT) & 18446744073709551615::UHUGEINT))) << 11::UHUGEINT) | ((xor(h, (((x) * 2870177450012600261::UHUGEINT) & 18446744073709551615::UHUGEINT))) >> 53::UHUGEINT)) & 18446744073709551615::UHUGEINT)) * 11400714785074694791::UHUGEINT) & 18446744073709551615::UHUGEINT)) AS h
    FROM after_word
),
mix1 AS (SELECT transaction_id, (((xor(h, (h >> 33::UHUGEINT))) * 14029467366897019727::UHUGEINT) & 18446744073709551615::UHUGEINT) AS h FROM after_bytes),
mix2 AS (SELECT transaction_id, (((xor(h, (h >> 29::UHUGEINT))) * 1609587929392839161::UHUGEINT) & 18446744073709551615::UHUGEINT) AS h FROM mix1),
mix3 AS (SELECT transaction_id, xor(h, (h >> 32::UHUGEINT)) AS h FROM mix2)
SELECT transaction_id,
       CASE WHEN h >= 9223372036854775808::UHUGEINT
            THEN CAST(CAST(h AS HUGEINT) - 18446744073709551616::HUGEINT AS BIGINT)
            ELSE CAST(h AS BIGINT) END AS h
FROM mix3
