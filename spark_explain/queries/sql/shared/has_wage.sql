isfinite(wage) AND wage > 0
