"""DataFrame -> DataFrame operators. Each works on all keys at once and
never collects a fact table to the Spark driver."""
