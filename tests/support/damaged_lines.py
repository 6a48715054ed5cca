"""Two valid JSON lines and a Hypothesis strategy that applies random synthetic corruption to them."""

from hypothesis import strategies as st

from tests.support.tables import line

VALID_LINE = line(
    name='Café "Nord"',
    ceased=True,
    ceased_on="2020-2-29",
    natures_of_control=["votes", "votes"],
    date_of_birth={"month": 7, "year": 1975},
    links={"self": "/c/1"},
)

# Uses the publisher's usual format: compact JSON with sorted keys and no escapes.
TYPICAL_LINE = (
    '{"company_number":"00000001","data":{"address":{"premises":"1","region":"Café"},"ceased":true,'
    '"date_of_birth":{"month":7,"year":1975},"exemptions":[{"exempt_from":"x"}],"kind":null,'
    '"natures_of_control":["votes","a,b"],"notified_on":"2020-2-29"}}'
)


@st.composite
def damaged_lines(draw):
    text = draw(st.sampled_from([VALID_LINE, TYPICAL_LINE]))
    for _ in range(draw(st.integers(0, 2))):
        start = draw(st.integers(0, len(text)))
        replacement = draw(
            st.sampled_from([*'{}[]",:\\ \t0179.-e', "", "null", "true", '"":'])
        )
        text = text[:start] + replacement + text[start + draw(st.integers(0, 3)) :]
    return text
