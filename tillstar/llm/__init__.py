"""Text and embedding preprocessing for language model training.

- ``suffix_tree``: scores texts with a probabilistic suffix tree.
- ``max_score``: exact top-k search by inner product.
- ``line_dedup``: removes passages duplicated from an earlier document.
- ``piece_codec``: SentencePiece encoding and decoding.
- ``simhash``: groups near-duplicate texts.
- ``warc`` and ``fixity``: write web archives and locate corruption in their replicas.
- ``packing``: packs tokenized documents into fixed-length sequences.
- ``secret_scan``: detects and redacts credentials, including those under nested encodings.
- ``embedding_dedup``: groups near-duplicate vectors.
- ``toxicity``: trains a toxicity classifier.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
