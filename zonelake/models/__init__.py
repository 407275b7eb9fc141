"""Machine learning models.

Training and inference are separate calls. Training saves the model to a path that must not
already exist, and inference loads it from there.
"""
