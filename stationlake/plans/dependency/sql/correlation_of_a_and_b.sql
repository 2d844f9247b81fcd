-- An aggregate over columns a and b, which are null together or not at all.
CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END
