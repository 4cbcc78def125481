"""A distributed hierarchical Pitman-Yor language model (Teh 2006) that scales with its corpus.

`model` contains the Spark jobs for fitting and scoring, `ngrams` converts texts to hashed n-grams,
`seating` is the per-shard Gibbs sampler, and `parcels` serializes the arrays that shards exchange.
"""
