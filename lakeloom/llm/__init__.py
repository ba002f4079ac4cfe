"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of documents or web pages:

* ``token_counts``   tokens per section of a document, from one encoding of the whole text
* ``page_text``      main text of HTML pages by tag-path ratios
* ``toxicity``       convolutional toxicity classifier with thresholds per language
* ``quality_votes``  weakly supervised quality rules
* ``simhash``        near-duplicate classes of SimHash fingerprints
* ``archives``       web archives packed in ZIP files, written and range-read
* ``contamination``  benchmark passages found in and removed from documents
* ``quality_model``  quality classifier over random-indexing word vectors
* ``surrogates``     keyed replacements for personal data
* ``byte_bpe``       byte-level BPE encoding and decoding
* ``conversations``  cheapest repair of damaged conversations
* ``search``         ranked lexical search
* ``repeats``        passages that repeat across documents, found by recompression and removed

``queries`` applies each of them to the tables of one folder.
"""
