"""Prepare text corpora for language model training: filter, deduplicate, mix, pack and shard.

The operators share three conventions. Null text is treated as an empty string. Operators that
return their input rows pass extra columns through, overwriting any that share a name with an output
column. Scratch tables are stored under ``spark.checkpoint.dir``, so jobs tolerate executor loss.
"""
