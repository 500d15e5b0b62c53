-- Readings in [2024-12-01, 2025-01-01), repeats kept.
SELECT * FROM readings WHERE ts >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
