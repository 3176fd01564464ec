"""Composable ``DataFrame -> DataFrame`` operators.

Column operators type, recode, round and mask columns in place; filters drop
rows; quality checks count rule violations in one pass.  All of them are lazy
except the checks, which run one aggregate action.
"""
