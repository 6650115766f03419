"""Example user programs for ``operators.udf.streaming_map_reduce``."""
