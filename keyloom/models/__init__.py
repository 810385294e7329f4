"""Pluggable components of the extraction pipeline: the part-of-speech tagger and the text encoder."""

from keyloom.models.base import LoadedModel, Model
from keyloom.models.custom import CustomModel
from keyloom.models.word_list import WordListModel

__all__ = ["CustomModel", "LoadedModel", "Model", "WordListModel"]
