import pyarrow.parquet as pq
import pytest
import tiktoken
import tokenizers

from closemark.llm.bpe import ByteBPE
from closemark.llm.queries import MULTILINGUAL_RANKS, PACKING_TOKENIZER
from closemark.llm.tokenizing import (
    SPLIT_PATTERN,
    JsonTokenizer,
    resolve_tokenizer_path,
)
from tests.helpers import collect_rows


@pytest.fixture(scope="session")
def documents(data_dir):
    return collect_rows(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )


@pytest.fixture(scope="session")
def quality_labels(data_dir):
    return dict(
        collect_rows(
            pq.read_table(f"{data_dir}/labels.parquet", columns=["doc_id", "quality"])
        )
    )


@pytest.fixture(scope="session")
def vocabulary():
    return ByteBPE.from_file(resolve_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="session")
def tiktoken_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="session")
def json_tokenizer():
    return JsonTokenizer(resolve_tokenizer_path(PACKING_TOKENIZER))


@pytest.fixture(scope="session")
def library_ids():
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        str(resolve_tokenizer_path(PACKING_TOKENIZER))
    )
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids
