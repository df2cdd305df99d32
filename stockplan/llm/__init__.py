"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames and the job that applies it to a folder of tables:

* ``sharding``         reproducible shuffle into balanced shards;
* ``mixing``           mix sources to target weights;
* ``language``         language identification;
* ``simhash``          near-duplicate documents by SimHash fingerprints;
* ``passages``         passages repeated word for word, found from selected positions;
* ``sentences``        runs of sentences repeated across documents;
* ``decontamination``  documents that hold benchmark items;
* ``neighbours``       near-duplicate embedding vectors;
* ``pages``            main text of web pages;
* ``negatives``        hard negatives for training embedding models;
* ``filter_audit``     what quality filters remove in every order;
* ``tokens``           token ids in a compressed block format;
* ``pieces``           token ids of SentencePiece models, and texts from ids.
"""
