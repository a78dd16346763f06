"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents or pages:

- ``quality``   rules on words and lines, with verdicts on whole hosts
- ``copies``    exact duplicates, compared by lists of verified chunks
- ``similar``   near duplicates by shingle overlap, with their groups
- ``repeats``   long byte strings that occur more than once
- ``mixing``    sources drawn to target weights
- ``tokens``    token counts by a tokenizer's own library
- ``bpe``       byte-pair encoding and decoding
- ``personal``  personal data in texts
- ``licenses``  licence notices and expressions
- ``urls``      allow and block rules for addresses
- ``embeddings`` near duplicates among vectors
- ``clusters``  k-means over vectors
- ``chats``     conversations with missing, repeated or misattributed turns

``queries`` applies them to a folder of tables with production parameters.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's code with them, so executors need no installation of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
