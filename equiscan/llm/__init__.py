"""Operations of a training-data pipeline over tables of texts and web pages.

Each module holds one operator that takes and returns DataFrames; :mod:`equiscan.llm.queries`
applies them to the stored tables. Nothing else in the library imports this package.

* ``sharding``       places rows in a weighted region, rack and shard tree by hash draws
* ``personal_data``  finds personal data by patterns and by labelers whose votes are reconciled
* ``url_rules``      allow and block rules for URLs, looked up by their rarest word
* ``anomaly``        keeps or drops documents by an isolation forest over text statistics
* ``tokens``         byte-level BPE encoding and decoding with a public vocabulary
* ``credentials``    finds credentials by patterns and by tests of randomness
* ``near_dup``       groups near-duplicate documents by b-bit MinHash
* ``contamination``  finds benchmark passages in documents by latent semantic retrieval
* ``language``       identifies languages with a small bidirectional recurrent network
* ``preference``     ranks documents by quality from preference pairs
* ``spelling``       ties rare spellings to common words one letter away by k-d trees over letter counts
* ``mixing``         mixes sources to target weights, in shards with a fair draw of each
* ``manifest``       proves that a row belongs to a dataset unchanged, by trees of digests
"""
