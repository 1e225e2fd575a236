"""Column expressions: text decoding, documents and addresses, id lists, asset paths."""

from revexport.functions.assets import basename, escape_reason, join_path, store_relative
from revexport.functions.documents import document_path, json_document
from revexport.functions.ids import id_list_problem, id_list_text, parse_id_list
from revexport.functions.text import decode_text, text_encoding

__all__ = [
    "basename",
    "decode_text",
    "document_path",
    "escape_reason",
    "id_list_problem",
    "id_list_text",
    "join_path",
    "json_document",
    "parse_id_list",
    "store_relative",
    "text_encoding",
]
