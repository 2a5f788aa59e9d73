"""Scalar Column functions and vector helpers."""

from quarry.functions.scalar import (abs_difference, array_mean, char_count, clean_text, keep_alphanumeric,
                                     label_missing, label_threshold, lower_strip, mean_word_length, nan_to_null,
                                     parse_decimal, request_url, round_even, space_tokens, strip_from_url,
                                     word_count, words)

__all__ = ["abs_difference", "array_mean", "char_count", "clean_text", "keep_alphanumeric", "label_missing",
           "label_threshold", "lower_strip", "mean_word_length", "nan_to_null", "parse_decimal", "request_url",
           "round_even", "space_tokens", "strip_from_url", "word_count", "words"]
