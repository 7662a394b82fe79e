"""Operations that prepare web text for training language models.

Nothing else in the package imports this subpackage.
"""
