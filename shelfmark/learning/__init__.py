"""Models for imputing missing metadata and discovering structure in it."""
