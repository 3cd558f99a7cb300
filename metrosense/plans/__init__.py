"""Plans that combine several operators into one lazy Spark plan."""
