"""Corpus preparation for language-model training data: packing, tokenization,
sharding, search, filtering and near-duplicate removal over tables of documents
and embeddings.  Nothing else in relkit depends on this subpackage."""
