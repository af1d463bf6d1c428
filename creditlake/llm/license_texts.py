"""Full texts of common licences and the headers that they prescribe for source files."""

from importlib.resources import files

_BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_BSD_CLOSING = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

BSD_2_CLAUSE = _BSD_OPENING + _BSD_CLOSING
BSD_3_CLAUSE = _BSD_OPENING + _BSD_NAMES + _BSD_CLOSING

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution.
"""

#: Licence -> its whole text, for those that are kept as files.
WHOLE = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (files(__package__) / "texts").iterdir() if f.name.endswith(".txt")}

_APACHE = WHOLE["Apache-2.0"][WHOLE["Apache-2.0"].rindex("Licensed under the Apache License"):]
_MPL_2, _MPL_1 = WHOLE["MPL-2.0"], WHOLE["MPL-1.1"]
_GNU = """This {noun} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind}General Public
License {version}.
"""
_GNU_REST = """
This {noun} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}General Public License for more details.

You should have received a copy of the GNU {kind}General Public License along with this {noun}"""
_GNU_ENDS = ["; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
             ". If not, see <https://www.gnu.org/licenses/>."]
_GNU_KINDS = {"GPL-1.0": ("", "1"), "GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.0": ("Library ", "2"), "LGPL-2.1": ("Lesser ", "2.1"),
              "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3")}


def _gnu_headers(kind: str, version: str) -> list[str]:
    """The paragraph that names the licence, alone and with the two that follow it."""
    by = "as published by the Free Software Foundation"
    later = "" if version == "1" else " of the License"
    grants = [f"{by}; either version {version}{later}, or (at your option) any later version", f"{by}; version {version}{later}",
              f"version {version} {by}"]
    out = []
    for noun in ("program", "library", "software", "file"):
        for grant in grants:
            first = _GNU.format(noun=noun, kind=kind, version=grant)
            out += [first, *(first + _GNU_REST.format(noun=noun, kind=kind) + end for end in _GNU_ENDS)]
    return out


#: Licence -> headers for source files.
HEADERS = {
    # The address and what follows it are often set apart, or left out.
    "Apache-2.0": [_APACHE, *(_APACHE[:_APACHE.index(end)] for end in ("Unless required", "http", "You may obtain"))],
    "MPL-2.0": [_MPL_2[_MPL_2.index("This Source Code Form is subject"):_MPL_2.index("If it is not possible or desirable")]],
    "MPL-1.1": [_MPL_1[_MPL_1.rindex("The contents of this file"):_MPL_1.rindex("Software distributed")]],
    **{name: _gnu_headers(*of) for name, of in _GNU_KINDS.items()},
}


def whole_texts(name: str) -> list[str]:
    """The text of a licence, as it is and without the advice on its use that follows the terms."""
    text = WHOLE[name]
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    return [text, terms, terms + end] if end else [text]
