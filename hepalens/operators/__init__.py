"""DataFrame → DataFrame operators.  Each one is a Spark plan over whole tables."""
