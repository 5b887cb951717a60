"""Text retrieval: corpus, chunks, vectors, nearest neighbours and answers."""
